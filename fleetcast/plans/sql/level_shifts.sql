WITH readings AS (SELECT * FROM {recent_readings} WHERE metric IN ('cpu', 'memory', 'filesystem')),
points AS {series_of_readings},
day_means AS (
    SELECT provider, host_id, metric, t,
           avg(value) OVER (PARTITION BY provider, host_id, metric ORDER BY t ROWS BETWEEN 0 PRECEDING AND 287 FOLLOWING)
               AS mean
    FROM points
    QUALIFY t <= n - 288
),
fortnights AS (
    SELECT provider, host_id, metric, t - 288 * day AS t, count(*) = 14 AS has_weeks,
           list(mean ORDER BY day) FILTER (day < 0) AS earlier, list(mean ORDER BY day) FILTER (day >= 0) AS later
    FROM day_means, range(-7, 7) AS days(day)
    GROUP BY 1, 2, 3, 4
),
shifted AS (
    SELECT provider, host_id, metric, t, ts,
           list_avg(if(has_weeks, earlier, earlier[-3:])) AS level_before,
           list_avg(if(has_weeks, later, later[:3])) AS level_after,
           level_after - level_before AS shift
    FROM fortnights JOIN points USING (provider, host_id, metric, t)
    WHERE len(earlier) >= 3 AND len(later) >= 3 AND abs(shift) >= 10 - 1e-6 AND if(
        has_weeks,
        len([i FOR i IN range(1, 8) IF (later[i] - earlier[i]) / shift < 0.5]) <= 1,
        len([i FOR i IN range(9) IF (later[1 + i % 3] - earlier[-1 - i // 3]) / shift < 0.8]) = 0
    )
),
starts AS (
    SELECT *, count(*) OVER w = 0 AS is_start
    FROM shifted
    WINDOW w AS (PARTITION BY provider, host_id, metric, shift > 0 ORDER BY t RANGE 288 PRECEDING EXCLUDE CURRENT ROW)
),
episodes AS (
    SELECT *, max(t) FILTER (is_start) OVER (PARTITION BY provider, host_id, metric, shift > 0 ORDER BY t) AS episode
    FROM starts
)
SELECT provider, host_id, metric, ts, level_before, level_after, shift
FROM episodes
QUALIFY row_number() OVER (PARTITION BY provider, host_id, metric, episode ORDER BY round(abs(shift), 6) DESC, t) = 1
