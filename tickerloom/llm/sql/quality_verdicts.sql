WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(lower(source), '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)),
repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_no),
measured AS (
    SELECT doc_id, host,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        concat_ws(',',
            IF(n_words < 50, 'short', NULL),
            IF(2 * n_repeat_words > n_words, 'repetitive', NULL),
            IF(4 * n_symbols > n_words, 'symbols', NULL),
            IF(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            IF(word_chars < 2 * n_words OR word_chars > 15 * n_words, 'word_length', NULL)) AS failed_rules
    FROM texts LEFT JOIN covered USING (row_no)),
hosts AS (SELECT host, count(*) AS n, count(*) FILTER (failed_rules != '') AS failures FROM measured GROUP BY host),
prior AS (
    SELECT avg(failures / n) AS mean, avg(1 / n) AS chance,
        var_pop(failures / n) / nullif(mean * (1 - mean), 0) - chance AS excess,
        CASE WHEN mean IS NULL THEN 2
            WHEN excess > 0 AND chance < 1 THEN least(greatest((1 - chance) / excess - 1, 2), 1000)
            ELSE 1000 END AS weight
    FROM hosts WHERE host != ''),
verdicts AS (
    SELECT host, round((failures + coalesce(mean, 0.5) * weight) / (n + weight), 9) AS host_rate,
        CASE WHEN host = '' THEN 'screened'
            WHEN host_rate - 2 * sqrt(host_rate * (1 - host_rate) / (n + weight + 1)) > greatest(0.5, mean)
                THEN 'blocked'
            WHEN host_rate > 0.1 THEN 'screened'
            ELSE 'trusted' END AS host_verdict
    FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND (host_verdict = 'trusted' OR host_verdict = 'screened' AND failed_rules = '') AS kept,
    failed_rules, host, host_rate, host_verdict
FROM measured JOIN verdicts USING (host)
