-- Euclidean distance of every embedding to the one with the smallest id.
WITH probe AS (SELECT embedding AS p FROM embeddings ORDER BY vec_id LIMIT 1)
SELECT vec_id,
       CASE WHEN embedding IS NULL OR p IS NULL OR list_count(embedding) <> len(embedding) OR list_count(p) <> len(p) THEN NULL
            ELSE sqrt(list_sum(list_transform(list_zip(embedding, p), lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ** 2))) END AS distance
FROM embeddings, probe
