-- The columns of license_labels that follow from the licences' names alone.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS word, unnest([
        CASE WHEN words[i + 1:i + 2] = ['mit', 'license'] THEN 'mit'
             WHEN words[i + 1:i + 2] = ['apache', 'license'] THEN 'apache'
             WHEN words[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl' END
        FOR i IN range(len(words))
    ]) AS label
    FROM worded
)
SELECT doc_id, n_words, count(label) AS n_base, min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded)
LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
