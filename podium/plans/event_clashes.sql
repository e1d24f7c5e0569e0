WITH e AS (
  SELECT DISTINCT athlete_code, country_code, event
  FROM (SELECT athlete_code, country_code, trim(unnest(events), ' ') AS event FROM athletes) WHERE event <> ''
), n AS (SELECT event, count(*) AS n FROM e GROUP BY event)
SELECT a.event AS event_a, b.event AS event_b, count(*) AS athletes, count(DISTINCT a.country_code) AS delegations,
  100.0 * count(*) / least(any_value(x.n), any_value(y.n)) AS share_pct
FROM e a JOIN e b ON a.athlete_code = b.athlete_code AND a.event < b.event
JOIN n x ON x.event = a.event JOIN n y ON y.event = b.event
GROUP BY a.event, b.event
