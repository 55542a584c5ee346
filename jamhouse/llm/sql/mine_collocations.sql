-- The 2,000 strongest collocations of each language, from the counts of all n-grams.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT
            lang,
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
),
sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
),
frequent AS MATERIALIZED (
    SELECT lang, array_to_string(words[start:start + width - 1], ' ') AS phrase, width, count(*) AS f
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM (SELECT *, unnest(range(1, 6)) AS width FROM pieces)
    )
    GROUP BY ALL
    HAVING count(*) >= 100
),
cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, width)) AS cut
    FROM frequent AS own
    WHERE width > 1 AND NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = own.lang AND longer.width > own.width AND longer.f >= own.f
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
),
weakest AS (
    SELECT
        cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN sizes USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest
QUALIFY rank <= 2000
