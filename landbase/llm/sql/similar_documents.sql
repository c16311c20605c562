WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+') AS words
    FROM documents
), corpus AS (
    SELECT count(*)::DOUBLE AS n_documents, sum(len(words))::DOUBLE / count(*) AS mean_length FROM split
), postings AS (
    SELECT doc_id, term, n_words::DOUBLE AS n_words, count(*)::DOUBLE AS frequency
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS term FROM split)
    GROUP BY ALL
), weights AS (
    SELECT term, ln(1 + (n_documents - count(*) + 0.5) / (count(*)::DOUBLE + 0.5)) AS idf, mean_length
    FROM postings, corpus
    GROUP BY term, n_documents, mean_length
), scored AS (
    -- Each term's score is rounded up to a multiple of 2^-24, which makes the sums exact.
    SELECT doc_id, term,
           ceil(idf * frequency * 2.2 / (frequency + 1.2 * (0.25 + 0.75 * n_words / mean_length)) * 16777216)
               / 16777216 AS score
    FROM postings JOIN weights USING (term)
), pairs AS (
    SELECT asked.doc_id AS query_id, scored.doc_id, sum(asked.frequency * score) AS score
    FROM postings asked JOIN scored USING (term)
    WHERE asked.doc_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM pairs
QUALIFY rank <= 10
