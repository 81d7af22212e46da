WITH readings AS {recent_readings},
residuals AS (
    SELECT *, value - regr_intercept(value, t) OVER w - t * regr_slope(value, t) OVER w AS e,
           unnest([72, 96, 144, 288, 2016]) AS lag_steps
    FROM {series_of_readings}
    WINDOW w AS (PARTITION BY provider, host_id, metric)
),
products AS (
    SELECT *, e * lead(e, lag_steps) OVER (PARTITION BY provider, host_id, metric, lag_steps ORDER BY t) AS product
    FROM residuals
    WHERE n >= 3 * lag_steps
),
scores AS (
    SELECT provider, host_id, metric, lag_steps,
           if(sqrt(avg(e * e)) < 1e-6, NULL, sum(product) / sum(e * e)) AS autocorrelation
    FROM products
    GROUP BY 1, 2, 3, 4
)
SELECT *, autocorrelation IS NOT NULL AND row_number() OVER w = 1 AS is_strongest
FROM scores
WINDOW w AS (PARTITION BY provider, host_id, metric ORDER BY autocorrelation DESC, lag_steps)
