WITH judged AS (
    SELECT coalesce(lang, '') AS part, quality, toxic, concat(
        IF(len(words) < 100, 'A', ''),
        IF(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', ''),
        IF(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM (SELECT *, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words FROM documents)
    LEFT JOIN labels USING (doc_id)),
kinds AS (
    SELECT part, failed, count(*) AS docs, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM judged GROUP BY ALL),
letters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) places(step)
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5),
replayed AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        regexp_matches(failed, '[-' || left(filter_order, step - 1) || ']') AS gone
    FROM kinds, steps)
SELECT part, filter_order, step,
    sum(IF(NOT gone AND NOT fails, docs, 0))::BIGINT AS kept,
    sum(IF(NOT gone AND fails, docs, 0))::BIGINT AS removed,
    sum(IF(gone AND fails, docs, 0))::BIGINT AS redundant,
    sum(IF(failed = letter, docs, 0))::BIGINT AS unique_fails,
    sum(IF(NOT gone AND fails, good, 0))::BIGINT AS good_lost,
    sum(IF(NOT gone AND fails, toxic, 0))::BIGINT AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM replayed
GROUP BY part, filter_order, step, letter
