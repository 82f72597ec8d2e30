-- Differences in word use between the sources of a language, counted word by word.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), used AS (
    SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN vocabulary USING (lang, term) GROUP BY ALL
), grouped AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT g.lang, g.source, v.term, coalesce(u.n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(u.n, 0) + 5)) // (sum(coalesce(u.n, 0)) OVER s + 5 * count(*) OVER s) AS p,
           1 + (1000000000::HUGEINT * (v.n + 5)) // (sum(v.n) OVER s + 5 * count(*) OVER s) AS q
    FROM grouped g JOIN vocabulary v USING (lang) LEFT JOIN used u USING (lang, source, term)
    WINDOW s AS (PARTITION BY g.lang, g.source)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM grouped a JOIN grouped b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
               FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
