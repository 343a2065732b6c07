WITH word_lists AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM word_lists
),
word_windows AS (
    SELECT *, if(place + 12 <= n_words, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING), NULL) AS passage
    FROM placed_words
),
judged_windows AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM word_windows
),
judged_words AS (
    SELECT doc_id, place, word,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM judged_windows
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged_words USING (doc_id) GROUP BY doc_id
