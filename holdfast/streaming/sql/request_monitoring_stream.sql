-- One row per UTC day of traffic: volume, rejections, late arrivals, mean risk and fields too often missing.
WITH sent AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(emis_le))::DATE AS request_day,
        epoch_us(recu_le) - epoch_us(emis_le) > 3600e6 AS is_late
    FROM score_requests
), too_empty AS (
    SELECT request_day, variable
    FROM request_fields JOIN sent USING (request_id)
    JOIN (SELECT variable, avg(was_null::INT) AS usual FROM input_cells WHERE source = 'export' GROUP BY ALL)
        USING (variable)
    WHERE accepted GROUP BY request_day, variable HAVING avg((num IS NULL AND category IS NULL)::INT) > 2 * max(usual)
)
SELECT request_day, count(*) AS requests, count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (is_late) AS late,
    count(DISTINCT client_id) AS accounts, avg(probabilite) AS mean_risk, coalesce(max(names), '') AS missing_variables
FROM request_answers JOIN sent USING (request_id)
LEFT JOIN (SELECT request_day, string_agg(variable, ',' ORDER BY variable) AS names FROM too_empty GROUP BY ALL)
    USING (request_day)
GROUP BY request_day
