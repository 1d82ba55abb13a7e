"""Reference SQL, for DuckDB over the panel tables, of the jobs that follow members, phones and mappings over time."""

from panelcraft.plans.cohort_sql import PROJECTS, SURVEYS

# Entries, activations and meter days of invited members.
CONVERSION_CTE = f"""
ev AS (SELECT e.* FROM member_events e WHERE enc_nombre IN {SURVEYS} AND evt_fecha_creacion IS NOT NULL
       AND evt_p_id IN (SELECT p_id FROM members)),
entries AS (SELECT enc_nombre, evt_p_id AS p_id, MIN(evt_fecha_creacion) AS entry, CAST(MIN(evt_fecha_creacion) AS DATE) AS entry_day
            FROM ev WHERE evt_tipo = 20 GROUP BY ALL),
acts AS (SELECT evt_p_id AS p_id, evt_fecha_creacion AS moment FROM ev
         WHERE evt_tipo = 21 AND evt_subtipo_participacion IN ('CO_0', 'CO_1', 'CO_2', 'CO_3')),
used AS (SELECT DISTINCT p_id, CAST(try_strptime(CAST(activity_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS moment
         FROM device_activity JOIN members USING (panelist_key)
         WHERE activity_type = 'all' AND device_type = 'smartphone' AND activity_date_key > 20220301
           AND try_strptime(CAST(activity_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL)"""

RETENTION_SQL = f"""WITH {CONVERSION_CTE},
starts AS (SELECT enc_nombre, p_id, MIN(moment) AS start FROM entries JOIN used USING (p_id) WHERE moment >= entry_day GROUP BY ALL),
watched AS (SELECT enc_nombre, p_id, start, CAST(w AS INTEGER) AS week FROM starts, range(0, 30) r(w)
            WHERE start + CAST(7 * w + 6 AS INTEGER) <= DATE '2022-06-30')
SELECT enc_nombre, week, COUNT(*) AS observed, COUNT(*) FILTER (hit) AS active, COUNT(*) FILTER (hit) / COUNT(*) AS retention
FROM (SELECT *, EXISTS (FROM used u WHERE u.p_id = watched.p_id AND u.moment BETWEEN start + 7 * week AND start + 7 * week + 6) AS hit FROM watched)
GROUP BY ALL"""

AB_TEST_SQL = f"""WITH {CONVERSION_CTE},
watched AS (
    SELECT *, enc_nombre LIKE '%_AB' AS test FROM entries WHERE entry_day <= DATE '2022-06-03'
    AND enc_nombre IN ('RKT_720533_MX_m_weekly_recruitment_V3_AB', 'RKT_720533_MX_m_weekly_recruitment_V2')),
outcomes AS (
    SELECT test, 'activated' AS outcome, EXISTS (FROM acts a WHERE a.p_id = w.p_id AND moment >= entry AND CAST(moment AS DATE) < entry_day + 28) AS hit FROM watched w
    UNION ALL
    SELECT test, 'first_active', EXISTS (FROM used u WHERE u.p_id = w.p_id AND moment >= entry_day AND moment < entry_day + 28) FROM watched w),
arms AS (
    SELECT o.outcome, COUNT(hit) FILTER (test) AS n1, AVG(CAST(hit AS INT)) FILTER (test) AS p1,
           COUNT(hit) FILTER (NOT test) AS n2, AVG(CAST(hit AS INT)) FILTER (NOT test) AS p2
    FROM (VALUES ('activated'), ('first_active')) o(outcome) LEFT JOIN outcomes USING (outcome) GROUP BY o.outcome)
SELECT outcome, n1 AS test_members, p1 AS test_rate, n2 AS control_members, p2 AS control_rate, p1 - p2 AS difference,
       p1 - p2 - 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) AS ci_low,
       p1 - p2 + 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) AS ci_high FROM arms"""

GEO_AT_INVITATION_SQL = f"""
WITH inv AS (SELECT evt_id, p_codigo, enc_nombre, evt_fecha_creacion FROM member_events JOIN members ON evt_p_id = p_id
             WHERE evt_tipo = 20 AND enc_nombre IN {SURVEYS}),
best AS (SELECT evt_id, state, date FROM inv JOIN geo_states ON panelist_code = p_codigo AND date <= evt_fecha_creacion
         QUALIFY row_number() OVER (PARTITION BY evt_id ORDER BY date DESC, id DESC) = 1)
SELECT evt_id, p_codigo, enc_nombre, evt_fecha_creacion, state AS geoloc_state, date AS state_since
FROM inv LEFT JOIN best USING (evt_id)"""

METER_SESSIONS_SQL = """
WITH clean AS (SELECT DISTINCT panelist_key, device_key,
                      try_strptime(CAST(activity_date_key AS VARCHAR) || lpad(CAST(activity_time_key AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS moment
               FROM device_activity WHERE activity_date_key BETWEEN 20220215 AND 20220630 AND activity_time_key BETWEEN 0 AND 235959),
marked AS (SELECT *, coalesce(moment - lag(moment) OVER w > INTERVAL 30 MINUTE, TRUE) AS opens FROM clean WHERE moment IS NOT NULL
           WINDOW w AS (PARTITION BY panelist_key, device_key ORDER BY moment)),
numbered AS (SELECT *, SUM(CAST(opens AS INT)) OVER (PARTITION BY panelist_key, device_key ORDER BY moment) AS session FROM marked)
SELECT panelist_key, device_key, MIN(moment) AS session_start, MAX(moment) AS session_end, COUNT(*) AS moments
FROM numbered GROUP BY panelist_key, device_key, session"""

MAIL_PROJECTS_SQL = f"""WITH {CONVERSION_CTE},
mail AS (SELECT * FROM mail_events WHERE mail_tags_project IN {PROJECTS}),
firsts AS (SELECT p_id, MIN(moment) AS moment FROM acts GROUP BY p_id),
credit AS (
    SELECT f.p_id, mail_tags_project AS project
    FROM firsts f JOIN members USING (p_id) LEFT JOIN mail ON mail_tags_panelist = p_codigo AND mail_timestamp <= moment AND event_type IN ('Open', 'Click')
    QUALIFY row_number() OVER (PARTITION BY f.p_id ORDER BY mail_timestamp DESC NULLS LAST, mail_tags_project) = 1),
projects AS (SELECT unnest({PROJECTS.replace("(", "[").replace(")", "]")}) AS project UNION ALL SELECT NULL)
SELECT project,
       (SELECT COUNT(DISTINCT mail_message_id) FROM mail WHERE mail_tags_project = project AND event_type = 'Send') AS sent,
       (SELECT COUNT(DISTINCT mail_message_id) FROM mail WHERE mail_tags_project = project AND event_type = 'Delivery') AS delivered,
       (SELECT COUNT(DISTINCT mail_message_id) FROM mail WHERE mail_tags_project = project AND event_type = 'Open') AS opened,
       (SELECT COUNT(DISTINCT mail_message_id) FROM mail WHERE mail_tags_project = project AND event_type = 'Click') AS clicked,
       (SELECT COUNT(*) FROM credit c WHERE c.project IS NOT DISTINCT FROM projects.project) AS activated
FROM projects"""

MAPPING_HISTORY_SQL = """
WITH days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number FROM (SELECT DISTINCT snapshot_date FROM mapping_snapshots)),
found AS (SELECT DISTINCT s.*, number FROM mapping_snapshots s JOIN days USING (snapshot_date)),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY comp_co_id, comp_source_var_name, comp_destination_vd_id, vd_nombre ORDER BY number) AS run FROM found)
SELECT comp_co_id, comp_source_var_name, comp_destination_vd_id, vd_nombre, MIN(snapshot_date) AS valid_from, MAX(snapshot_date) AS valid_to,
       MAX(snapshot_date) = (SELECT MAX(snapshot_date) FROM days) AS current
FROM runs GROUP BY comp_co_id, comp_source_var_name, comp_destination_vd_id, vd_nombre, run"""


def _link(child: str, parent: str, text: bool = False) -> str:
    (table, value), (other, key) = child.split("."), parent.split(".")
    mend = f"lower(trim({value})) IN (SELECT lower(trim({key})) FROM {other} WHERE {key} IS NOT NULL)" if text else "FALSE"
    orphan = f"{value} IS NOT NULL AND {value} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)"
    return (f"SELECT '{child}' AS child, '{parent}' AS parent, COUNT(*) AS total, COUNT(*) FILTER ({value} IS NULL) AS missing, "
            f"COUNT(*) FILTER ({orphan}) AS orphans, COUNT(DISTINCT {value}) FILTER ({orphan}) AS orphan_values, "
            f"COUNT(*) FILTER ({orphan} AND {mend}) AS mendable FROM {table}")


LINK_AUDIT_SQL = " UNION ALL ".join([
    *(_link(c, "members.p_id") for c in ("member_events.evt_p_id", "member_attributes.pv_p_id", "devices.pdev_p_id", "member_panels.ppa_p_id")),
    *(_link(c, "members.p_codigo", True) for c in ("daily_activity.panelist_code", "geo_states.panelist_code", "mail_events.mail_tags_panelist")),
    _link("device_activity.panelist_key", "members.panelist_key"), _link("members.p_ub_id", "locations.ub_id"),
    _link("members.p_cam_id", "campaigns.cam_id"), _link("campaigns.cam_primera_encuesta_co_id", "connector_mappings.comp_co_id")])
