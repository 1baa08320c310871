-- The distinct trials in which both calls answered, with their vectors as doubles and the vectors' lengths.
SELECT DISTINCT *, vector_1::DOUBLE[] AS v1, vector_2::DOUBLE[] AS v2,
       sqrt(list_dot_product(v1, v1)) AS length_1, sqrt(list_dot_product(v2, v2)) AS length_2
FROM embedding_trial
WHERE vector_1 IS NOT NULL AND vector_2 IS NOT NULL
