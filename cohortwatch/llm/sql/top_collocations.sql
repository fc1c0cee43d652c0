WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS piece
    FROM documents
), grams AS MATERIALIZED (
    SELECT lang, piece[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(piece, 1) AS start FROM pieces), (VALUES (1), (2), (3)) AS sizes(size)
    WHERE start + size - 1 <= len(piece)
    GROUP BY ALL HAVING f >= 10
), cuts AS MATERIALIZED (
    SELECT cut.lang, cut.words, cut.f AS a, k, opening.f AS l, closing.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM grams) AS cut
    JOIN grams AS opening ON opening.lang = cut.lang AND opening.words = cut.words[:k]
    JOIN grams AS closing ON closing.lang = cut.lang AND closing.words = cut.words[k + 1:]
), nested AS (
    SELECT lang, words[:k] AS words FROM cuts WHERE 100 * a >= 50 * l
    UNION SELECT lang, words[k + 1:] FROM cuts WHERE 100 * a >= 50 * r
), weakest AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts ANTI JOIN nested USING (lang, words)
    QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(piece))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
