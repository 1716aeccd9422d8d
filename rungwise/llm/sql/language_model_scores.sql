WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), trigrams AS (
    SELECT *, lag(word) OVER in_order AS one_back, lag(word, 2) OVER in_order AS two_back
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS all_words,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS singles,
        count(one_back) OVER (PARTITION BY word, one_back)
            - count(one_back) OVER (PARTITION BY word, one_back, doc_id) AS pairs,
        count(two_back) OVER (PARTITION BY word, one_back, two_back)
            - count(two_back) OVER (PARTITION BY word, one_back, two_back, doc_id) AS triples
    FROM trigrams
), scored AS (
    SELECT doc_id, singles,
        least(place - 1, 2) - CASE WHEN triples > 0 THEN 2 WHEN pairs > 0 THEN 1 ELSE 0 END AS backoffs,
        CASE
            WHEN triples > 0 THEN triples / lag(pairs) OVER in_order
            WHEN pairs > 0 THEN pairs / lag(singles) OVER in_order
            ELSE (singles + 1) / (all_words + 1)
        END AS ratio
    FROM elsewhere WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs, count(*) FILTER (singles = 0) AS n_unseen
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
