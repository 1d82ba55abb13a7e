"""Reference SQL of member, device, meter and activity jobs, for DuckDB over
the panel tables. Each constant states one result in plain SQL."""

AGE = "CAST(floor(date_diff('day', p_fecha_nacimiento, DATE '2022-06-01') / 365.25) AS INTEGER)"

STATUS_FLAG_SQL = "SELECT p_id, CASE WHEN p_estado = 81 THEN '1' ELSE '0' END AS frozen FROM members"

REGISTRATION_DATE_SQL = """
SELECT p_id, CAST(p_fecha_registro AS DATE) AS p_fecha_registro_date, p_fecha_nacimiento FROM members"""

AGE_YEARS_SQL = f"SELECT p_id, {AGE} AS age FROM members"

AGE_BAND_SQL = f"""
SELECT p_id, CASE WHEN {AGE} >= 65 THEN '65+' WHEN {AGE} BETWEEN 55 AND 64 THEN '55_64'
                  WHEN {AGE} BETWEEN 45 AND 54 THEN '45_54' WHEN {AGE} BETWEEN 35 AND 44 THEN '35_44'
                  WHEN {AGE} BETWEEN 25 AND 34 THEN '25_34' WHEN {AGE} BETWEEN 16 AND 24 THEN '16_24' END AS age_band
FROM members"""

AGE_RANGE_RULES_SQL = f"""
SELECT p_id, CASE WHEN {AGE} > 64 THEN '65+' WHEN {AGE} BETWEEN 55 AND 64 THEN '55_64'
                  WHEN {AGE} BETWEEN 45 AND 54 THEN '45_54' WHEN {AGE} BETWEEN 35 AND 44 THEN '35_44'
                  WHEN {AGE} BETWEEN 25 AND 34 THEN '25_34' WHEN {AGE} BETWEEN 16 AND 24 THEN '16_24'
                  WHEN p_estado = 81 THEN '1' ELSE '0' END AS age_range
FROM members"""

NORMALIZED_MEMBERS_SQL = """
SELECT CAST(p_id AS DOUBLE) AS p_id, p_codigo, p_pais, CAST(p_sexo AS DOUBLE) AS p_sexo,
       CAST(date_diff('day', DATE '1970-01-01', p_fecha_nacimiento) AS DOUBLE) AS p_fecha_nacimiento,
       CAST(epoch_us(p_fecha_registro) AS DOUBLE) / 1000000.0 AS p_fecha_registro,
       CAST(p_estado AS DOUBLE) AS p_estado, CAST(p_ub_id AS DOUBLE) AS p_ub_id,
       CAST(p_cam_id AS DOUBLE) AS p_cam_id, CAST(panelist_key AS DOUBLE) AS panelist_key,
       panelist_state, meter_status
FROM members"""

REGISTRATION_LOOKBACK_SQL = """
SELECT p_id, p_codigo, p_fecha_registro FROM members
WHERE p_fecha_registro >= TIMESTAMP '2022-05-31 18:45:00' - INTERVAL 1 MONTH"""

REGION_SQL = """
SELECT m.p_id, m.p_codigo,
       CASE WHEN m.p_pais IN ('CL', 'BR', 'AR', 'ES', 'MX') AND l.ub_pais = m.p_pais THEN l.ub_nivel_1_nombre END AS region
FROM members m LEFT JOIN locations l ON m.p_ub_id = l.ub_id"""

MEMBER_GEO_MERGE_SQL = """
SELECT m.p_id, m.p_codigo, g.state FROM members m
LEFT JOIN geo_states g ON m.p_codigo IS NOT DISTINCT FROM g.panelist_code"""

MEMBER_ATTRIBUTE_GROUPS_SQL = """
SELECT m.p_id, a.pv_valor, s.pv_valor AS sel FROM members m
LEFT JOIN member_attributes a ON m.p_id = a.pv_p_id AND a.pv_vd_id IN (61001201, 61001388, 61001512, 61001790)
LEFT JOIN member_attributes s ON m.p_id = s.pv_p_id AND s.pv_vd_id IN (70220113, 70220548, 70221006, 70221417, 70221999)"""

MEMBER_CAMPAIGN_PANELS_SQL = """
SELECT m.p_id, c.cam_nombre, mp.pa_nombre FROM members m
LEFT JOIN campaigns c ON m.p_cam_id = c.cam_id
LEFT JOIN member_panels mp ON m.p_id = mp.ppa_p_id"""

ACTIVATION_EVENTS_SQL = """
SELECT evt_id, evt_p_id, enc_nombre, evt_subtipo_participacion FROM member_events
WHERE evt_tipo = 21 AND evt_subtipo_participacion IN ('CO_0', 'CO_1', 'CO_2', 'CO_3')"""

NONBLANK_ANSWERS_SQL = "SELECT * FROM member_attributes WHERE pv_valor IS NOT NULL AND pv_valor <> ''"

MEMBER_ATTRIBUTES_SQL = "SELECT pv_p_id, pv_vd_id, pv_valor FROM member_attributes"

MEMBERS_SQL = "SELECT * FROM members"

GEO_STATES_SQL = "SELECT id, panelist_code, state, date FROM geo_states"

GEO_RENAMED_SQL = "SELECT panelist_code AS p_codigo, state AS geoloc_state FROM geo_states"

ANDROID_VERSION_SQL = """
SELECT pdev_id, CASE WHEN TRY_CAST(pdev_os AS DOUBLE) = 31 THEN '12' WHEN TRY_CAST(pdev_os AS DOUBLE) = 30 THEN '11'
                     WHEN TRY_CAST(pdev_os AS DOUBLE) = 29 THEN '10' WHEN TRY_CAST(pdev_os AS DOUBLE) = 28 THEN '9'
                     WHEN TRY_CAST(pdev_os AS DOUBLE) < 28 THEN 'Other' END AS android_vers
FROM devices"""

NEWEST_DEVICES_SQL = """
SELECT d.pdev_id, d.pdev_p_id, d.pdev_creation_timestamp, d.pdev_last_login_timestamp
FROM (SELECT pdev_p_id, MAX(pdev_creation_timestamp) AS max_created FROM devices GROUP BY pdev_p_id) r
JOIN devices d ON d.pdev_p_id = r.pdev_p_id AND d.pdev_creation_timestamp = r.max_created"""

DEVICE_MAX_TIMES_SQL = """
SELECT pdev_p_id, MAX(pdev_creation_timestamp) AS max_created, MAX(pdev_last_login_timestamp) AS max_login
FROM devices GROUP BY pdev_p_id"""

METER_ROWS_CTE = """
meter AS (
    SELECT * FROM device_activity
    WHERE activity_date_key > 20220301 AND activity_type = 'all' AND device_type = 'smartphone'
)"""

FILTERED_ACTIVITY_SQL = f"WITH {METER_ROWS_CTE} SELECT * FROM meter"

DEVICE_ROW_COUNTS_SQL = f"""WITH {METER_ROWS_CTE}
SELECT device_key, CAST(COUNT(*) AS BIGINT) AS n FROM meter GROUP BY device_key"""

ROWS_WITH_DEVICE_COUNT_SQL = f"""WITH {METER_ROWS_CTE}
SELECT panelist_key, device_key, activity_date_key, activity_time_key,
       CAST(COUNT(*) OVER (PARTITION BY device_key) AS BIGINT) AS n
FROM meter"""

PRIMARY_DEVICE_PER_MEMBER_SQL = f"""WITH {METER_ROWS_CTE},
n AS (SELECT device_key, CAST(COUNT(*) AS BIGINT) AS n FROM meter GROUP BY device_key),
pairs AS (SELECT DISTINCT panelist_key, device_key FROM meter)
SELECT panelist_key, device_key, n FROM (
    SELECT p.panelist_key, p.device_key, n.n,
           row_number() OVER (PARTITION BY p.panelist_key ORDER BY n.n DESC, p.device_key ASC) AS rn
    FROM pairs p JOIN n ON n.device_key = p.device_key) WHERE rn = 1"""

CLEAN_DEVICE_ACTIVITY_SQL = """
SELECT DISTINCT * FROM device_activity
WHERE activity_date_key BETWEEN 20220215 AND 20220630
  AND try_strptime(CAST(activity_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL"""

DISTINCT_ACTIVITY_SQL = "SELECT DISTINCT panelist_code, date FROM daily_activity"

ACTIVITY_COUNTS_SQL = """
SELECT panelist_code, date, CAST(COUNT(*) AS BIGINT) AS n FROM daily_activity
WHERE date IS NOT NULL GROUP BY panelist_code, date"""

ACTIVITY_TOTAL_SQL = """
SELECT panelist_code, CAST(COUNT(date) AS BIGINT) AS days FROM daily_activity GROUP BY panelist_code"""

ACTIVITY_MATRIX_SQL = """
WITH activity AS (SELECT * FROM daily_activity)
SELECT c.panelist_code, list(COALESCE(k.n, 0) ORDER BY d.i) AS day_counts,
       CAST(SUM(COALESCE(k.n, 0)) AS BIGINT) AS days
FROM (SELECT DISTINCT panelist_code FROM activity) c
CROSS JOIN range(61) d(i)
LEFT JOIN (
    SELECT panelist_code, date_diff('day', DATE '2022-03-01', date) AS i, CAST(COUNT(*) AS BIGINT) AS n
    FROM activity WHERE date BETWEEN DATE '2022-03-01' AND DATE '2022-04-30'
    GROUP BY panelist_code, date) k
  ON k.panelist_code = c.panelist_code AND k.i = d.i
GROUP BY c.panelist_code"""
