SELECT lang, count(n_chars) AS count, avg(n_chars) AS mean, stddev_samp(n_chars) AS std, min(n_chars)::DOUBLE AS min,
       quantile_cont(n_chars::DOUBLE, 0.25) AS q25, quantile_cont(n_chars::DOUBLE, 0.5) AS q50,
       quantile_cont(n_chars::DOUBLE, 0.75) AS q75, max(n_chars)::DOUBLE AS max,
       CASE WHEN count(n_chars) < 3 THEN NULL WHEN min(n_chars) = max(n_chars) THEN 0.0 ELSE skewness(n_chars) END AS skewness
FROM documents WHERE lang IS NOT NULL GROUP BY lang
