WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) AS shifts(shift)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, source,
           regexp_extract_all(regexp_replace(lower(unnest(lines)), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS line
    FROM docs
),
removed AS (
    SELECT doc_id, count(*) AS n_lines, sum(len(line))::BIGINT AS n_lost
    FROM (
        FROM lines
        QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY source, line)
                > greatest(5, 0.01 * count(DISTINCT doc_id) OVER (PARTITION BY source))
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND (n_lost IS NULL OR n_words - n_lost >= greatest(20, 0.5 * n_words)) AS kept,
       coalesce(n_lines, 0) AS n_lines_removed, n_words - coalesce(n_lost, 0) AS n_words_left
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id)
