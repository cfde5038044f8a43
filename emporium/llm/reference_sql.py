"""What some of the corpus queries return, as DuckDB SQL over views named like the tables."""

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_LETTER_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x60\x7B-\x7F]+')"

RANKED_DOCUMENTS = f"""
WITH terms AS (SELECT doc_id, unnest({_TERMS.format('text')}) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2.0 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
            FROM tf, totals GROUP BY term, docs),
items AS (SELECT DISTINCT item_id, unnest({_TERMS.format('text')}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total))))::BIGINT AS score
    FROM items JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

SOURCE_DIVERGENCE = f"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source
              FROM documents),
terms AS (SELECT doc_id, lang, source, unnest({_LETTER_TERMS.format('text')}) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM terms GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
languages AS (SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM terms JOIN kept USING (lang, term) GROUP BY ALL),
filled AS (SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, k.lang_n
           FROM sources s JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (SELECT *, 1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v)::HUGEINT AS p,
                  1 + (1000000000 * (lang_n + 5)::HUGEINT) // (lang_total + 5 * v)::HUGEINT AS q
           FROM filled JOIN languages USING (lang)),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL)
SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value,
       row_number() OVER (PARTITION BY a.lang, a.source ORDER BY coalesce(value, 0) DESC, b.source)::INT AS rank
FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
UNION ALL
SELECT lang, source, 'term', term, (p - q)::BIGINT,
       row_number() OVER (PARTITION BY lang, source ORDER BY p - q DESC, term)::INT AS rank
FROM shares WHERE n > 0 AND p > q QUALIFY rank <= 50
"""
