-- The normal equations of the three centred terms a, b and c, solved by Cramer's rule.
-- uses: scored_posts
WITH points AS (
    SELECT ai_related::DOUBLE AS a, sentiment_score AS b, (coalesce(selftext, '') <> '')::DOUBLE AS c,
        ln(1 + greatest(score::BIGINT + num_comments, 0)) AS y
    FROM scored_posts
    QUALIFY run_date = min(run_date) OVER (PARTITION BY id) AND score IS NOT NULL AND num_comments IS NOT NULL
), moments AS (
    SELECT count(*) AS post_count, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, avg(y) AS my,
        var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc, var_pop(y) AS yy,
        covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
        covar_pop(a, y) AS ya, covar_pop(b, y) AS yb, covar_pop(c, y) AS yc
    FROM points
), solved AS (
    SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS determinant,
        if(determinant > 1e-9 * aa * bb * cc AND yy > 1e-20, determinant, NULL) AS d,
        (ya * (bb * cc - bc * bc) - ab * (yb * cc - bc * yc) + ac * (yb * bc - bb * yc)) / d AS ka,
        (aa * (yb * cc - bc * yc) - ya * (ab * cc - bc * ac) + ac * (ab * yc - yb * ac)) / d AS kb,
        (aa * (bb * yc - yb * bc) - ab * (ab * yc - yb * ac) + ya * (ab * bc - bb * ac)) / d AS kc
    FROM moments
)
SELECT unnest(['intercept', 'ai_related', 'sentiment', 'has_body']) AS term,
    unnest([my - ka * ma - kb * mb - kc * mc, ka, kb, kc]) AS coefficient,
    post_count, (ka * ya + kb * yb + kc * yc) / yy AS r_squared
FROM solved
