-- Points and appearances per player and season within an inclusive gameweek
-- range (:start_event to :end_event), from each player's newest summary whose
-- body has both history and fixtures arrays.
WITH parsed AS (
  SELECT season, element, fetched_at,
         from_json(body, 'history array<struct<round: string, total_points: string, minutes: string>>, fixtures array<string>') AS p
  FROM summary_payloads
),
newest AS (
  SELECT season, element, max_by(p, fetched_at) AS p
  FROM parsed
  WHERE p.history IS NOT NULL AND p.fixtures IS NOT NULL
  GROUP BY season, element
)
SELECT season,
       element,
       CAST(SUM(coalesce(try_cast(h.total_points AS BIGINT), 0)) AS BIGINT) AS points,
       CAST(COUNT_IF(try_cast(h.minutes AS BIGINT) > 0) AS BIGINT) AS appearances
FROM newest LATERAL VIEW explode(p.history) x AS h
WHERE try_cast(h.round AS BIGINT) BETWEEN :start_event AND :end_event
GROUP BY season, element
