WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
),
words AS (
    SELECT row_id, count(*) AS words, count(DISTINCT word) AS distinct_words
    FROM (SELECT row_id, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS word FROM texts)
    GROUP BY row_id
),
judged AS (
    SELECT part, quality IS NOT DISTINCT FROM 1 AS good, toxic IS NOT DISTINCT FROM 1 AS toxic,
        CASE WHEN coalesce(words, 0) < 200 THEN 'A' ELSE '' END
        || CASE WHEN 100 * distinct_words < 50 * words THEN 'B' ELSE '' END
        || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
        || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
        || CASE WHEN min(doc_id) OVER (PARTITION BY text) < doc_id THEN 'E' ELSE '' END AS fails
    FROM texts LEFT JOIN words USING (row_id) LEFT JOIN labels USING (doc_id)
),
kinds AS (SELECT part, fails, good, toxic, count(*) AS documents FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
steps AS (
    SELECT filter_order, CAST(step AS INT) AS step, filter_order[step] AS f, left(filter_order, step - 1) AS before
    FROM orders, range(1, 6) AS s(step)
),
counts AS (
    SELECT part, filter_order, step, f,
        coalesce(sum(documents) FILTER (translate(fails, before || f, '') = fails), 0) AS kept,
        coalesce(sum(documents) FILTER (contains(fails, f) AND translate(fails, before, '') = fails), 0) AS removed,
        coalesce(sum(documents) FILTER (contains(fails, f) AND translate(fails, before, '') <> fails), 0) AS redundant,
        coalesce(sum(documents) FILTER (fails = f), 0) AS unique_fails,
        coalesce(sum(documents) FILTER (good AND contains(fails, f) AND translate(fails, before, '') = fails), 0) AS good_lost,
        coalesce(sum(documents) FILTER (toxic AND contains(fails, f) AND translate(fails, before, '') = fails), 0) AS toxic_lost
    FROM kinds, steps
    GROUP BY part, filter_order, step, f
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) OVER (PARTITION BY part, f) AS shapley
FROM counts
