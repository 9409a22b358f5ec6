WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, words[start : start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 6) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 100
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1
), scored AS (
    SELECT c.lang, phrase, c.f AS a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[: k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
