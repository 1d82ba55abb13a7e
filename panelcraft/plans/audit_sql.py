"""Reference SQL of the mapping audit, for DuckDB over the panel tables.

Each constant states one audit result in plain SQL, in the formulation of
the original report queries (one LEFT JOIN chain filtered by WHERE, the
missing list as a grid minus the present pairs), so comparing it with the
Spark plans checks the rewrite independently. Tables are referenced by
their names (``members``, ``campaigns``, ...).
"""

# The audit extract: distinct mappings of campaigns that recruited active
# Spanish members in the month before 2022-06-01.
EXTRACT_CTE = """
extract AS (
    SELECT DISTINCT cm.comp_source_var_name AS source_var, cm.vd_nombre AS dest_var,
           mp.pa_nombre AS panel, c.cam_nombre AS campaign
    FROM campaigns c
    LEFT JOIN connector_mappings cm ON cm.comp_co_id = c.cam_primera_encuesta_co_id
    LEFT JOIN members p ON c.cam_id = p.p_cam_id
    LEFT JOIN member_panels mp ON p.p_id = mp.ppa_p_id
    WHERE p.p_estado = 70 AND p.p_pais = 'ES'
      AND p.p_fecha_registro >= TIMESTAMP '2022-06-01 00:00:00' - INTERVAL 1 MONTH
      AND c.cam_primera_encuesta_sm2_desk_title LIKE 'FIRST_ACTIVITY%'
)"""

MAJORITY_CTE = """
votes AS (
    SELECT source_var, dest_var, COUNT(*) AS n FROM extract
    WHERE source_var IS NOT NULL AND dest_var IS NOT NULL GROUP BY source_var, dest_var
),
majority AS (
    SELECT source_var, dest_var AS majority_dest FROM (
        SELECT source_var, dest_var,
               row_number() OVER (PARTITION BY source_var ORDER BY n DESC, dest_var ASC) AS rn
        FROM votes) WHERE rn = 1
),
minority AS (
    SELECT e.* FROM extract e JOIN majority m ON e.source_var = m.source_var
    WHERE e.dest_var IS NOT NULL AND e.dest_var <> m.majority_dest
)"""

MISSING_CTE = """
universe AS (SELECT DISTINCT COALESCE(campaign, 'NA') AS c FROM extract),
vars AS (SELECT DISTINCT source_var FROM extract WHERE source_var IS NOT NULL),
present AS (SELECT DISTINCT source_var, COALESCE(campaign, 'NA') AS c FROM extract WHERE source_var IS NOT NULL),
missing AS (
    SELECT v.source_var, u.c FROM vars v CROSS JOIN universe u
    EXCEPT
    SELECT source_var, c FROM present
),
missing_report AS (
    SELECT source_var, string_agg(c, ', ' ORDER BY c) AS missing_campaigns FROM missing GROUP BY source_var
)"""

BASELINE_CTE = """
reference AS (SELECT MIN(source_var) AS reference_var FROM extract WHERE panel = 'panel_esp'),
baseline AS (
    SELECT (SELECT reference_var FROM reference) AS reference_var,
           CAST((SELECT COUNT(*) FROM extract
                 WHERE panel = 'panel_esp' AND source_var = (SELECT reference_var FROM reference)) AS BIGINT) AS baseline
),
deviation AS (
    SELECT c.source_var, CAST(c.n AS BIGINT) AS n, e.campaign
    FROM (SELECT source_var, COUNT(*) AS n FROM extract GROUP BY source_var) c
    JOIN extract e ON c.source_var IS NOT DISTINCT FROM e.source_var
    WHERE c.n <> (SELECT baseline FROM baseline)
)"""

CORRECTIONS_CTE = """
corrections AS (
    SELECT campaign, panel AS current_panel, 'panel_esp' AS correct_panel FROM (
        SELECT panel, campaign,
               row_number() OVER (PARTITION BY panel ORDER BY source_var ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
        FROM minority) WHERE rn = 1
)"""

MAPPING_EXTRACT_SQL = f"WITH {EXTRACT_CTE} SELECT * FROM extract"

DESTINATIONS_PER_VARIABLE_SQL = f"""WITH {EXTRACT_CTE}
SELECT source_var,
       CAST(COUNT(DISTINCT dest_var) + MAX(CASE WHEN dest_var IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_destinations
FROM extract GROUP BY source_var"""

DESTINATION_COUNTS_SQL = f"""WITH {EXTRACT_CTE}
SELECT source_var, dest_var, CAST(COUNT(*) AS BIGINT) AS n FROM extract GROUP BY source_var, dest_var"""

ORDERED_DESTINATION_COUNTS_SQL = f"""WITH {EXTRACT_CTE},
counts AS (SELECT source_var, dest_var, CAST(COUNT(*) AS BIGINT) AS n FROM extract GROUP BY source_var, dest_var)
SELECT CAST(row_number() OVER (ORDER BY source_var ASC NULLS FIRST, dest_var ASC NULLS FIRST) AS INTEGER) AS pos,
       source_var, dest_var, n
FROM counts"""

MAJORITY_DESTINATION_SQL = f"WITH {EXTRACT_CTE}, {MAJORITY_CTE} SELECT source_var, majority_dest FROM majority"

FIRST_CAMPAIGN_PER_PANEL_SQL = f"""WITH {EXTRACT_CTE}
SELECT panel, campaign FROM (
    SELECT panel, campaign,
           row_number() OVER (PARTITION BY panel ORDER BY source_var ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
    FROM extract) WHERE rn = 1"""

CAMPAIGNS_PER_PANEL_SQL = f"""WITH {EXTRACT_CTE}
SELECT panel, string_agg(c, ', ' ORDER BY c) AS campaigns
FROM (SELECT DISTINCT panel, COALESCE(campaign, 'NA') AS c FROM extract) GROUP BY panel"""

REFERENCE_VARIABLE_SQL = f"""WITH {EXTRACT_CTE}
SELECT MIN(source_var) AS reference_var FROM extract WHERE panel = 'panel_esp'"""

BASELINE_COUNT_SQL = f"WITH {EXTRACT_CTE}, {BASELINE_CTE} SELECT reference_var, baseline FROM baseline"

COUNT_DEVIATION_SQL = f"WITH {EXTRACT_CTE}, {BASELINE_CTE} SELECT * FROM deviation"

MISSING_CAMPAIGNS_SQL = f"WITH {EXTRACT_CTE}, {MISSING_CTE} SELECT * FROM missing_report"

MISSING_PAIRS_SQL = f"WITH {EXTRACT_CTE}, {MISSING_CTE} SELECT source_var, c AS campaign FROM missing"

MINORITY_MAPPINGS_SQL = f"""WITH {EXTRACT_CTE}, {MAJORITY_CTE}
SELECT DISTINCT source_var, dest_var, campaign FROM minority"""

PANEL_CORRECTIONS_SQL = f"WITH {EXTRACT_CTE}, {MAJORITY_CTE}, {CORRECTIONS_CTE} SELECT * FROM corrections"

MAPPING_AUDIT_SQL = f"""WITH {EXTRACT_CTE}, {MAJORITY_CTE}, {MISSING_CTE}, {BASELINE_CTE}, {CORRECTIONS_CTE}
SELECT 'count_deviation' AS report, source_var, CAST(NULL AS VARCHAR) AS dest_var, campaign, n,
       CAST(NULL AS VARCHAR) AS missing_campaigns, CAST(NULL AS VARCHAR) AS current_panel,
       CAST(NULL AS VARCHAR) AS correct_panel
FROM deviation
UNION ALL
SELECT 'missing_campaigns', source_var, NULL, NULL, CAST(NULL AS BIGINT), missing_campaigns, NULL, NULL
FROM missing_report
UNION ALL
SELECT DISTINCT 'minority_mappings', source_var, dest_var, campaign, CAST(NULL AS BIGINT), NULL, NULL, NULL
FROM minority
UNION ALL
SELECT 'panel_corrections', NULL, NULL, campaign, CAST(NULL AS BIGINT), NULL, current_panel, correct_panel
FROM corrections"""

DATED_EXPORT_SQL = f"""WITH {EXTRACT_CTE}, {MAJORITY_CTE}, {MISSING_CTE}, {CORRECTIONS_CTE}
SELECT 'variable_missing_campaign_df_2022_06_01.csv' AS file_name,
       CAST((SELECT COUNT(*) FROM missing_report) AS BIGINT) AS data_rows
UNION ALL
SELECT 'output_df1_2022_06_01.csv',
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT source_var, dest_var, campaign FROM minority)) AS BIGINT)
UNION ALL
SELECT 'output_df2_2022_06_01.csv', CAST((SELECT COUNT(*) FROM corrections) AS BIGINT)"""

# The same missing-campaign audit for every non-NULL member country.
MISSING_CAMPAIGNS_BY_COUNTRY_SQL = """
WITH extract AS (
    SELECT DISTINCT p.p_pais AS country, cm.comp_source_var_name AS source_var, cm.vd_nombre AS dest_var,
           mp.pa_nombre AS panel, c.cam_nombre AS campaign
    FROM campaigns c
    LEFT JOIN connector_mappings cm ON cm.comp_co_id = c.cam_primera_encuesta_co_id
    LEFT JOIN members p ON c.cam_id = p.p_cam_id
    LEFT JOIN member_panels mp ON p.p_id = mp.ppa_p_id
    WHERE p.p_estado = 70 AND p.p_pais IS NOT NULL
      AND p.p_fecha_registro >= TIMESTAMP '2022-06-01 00:00:00' - INTERVAL 1 MONTH
      AND c.cam_primera_encuesta_sm2_desk_title LIKE 'FIRST_ACTIVITY%'
),
universe AS (SELECT DISTINCT country, COALESCE(campaign, 'NA') AS c FROM extract),
vars AS (SELECT DISTINCT country, source_var FROM extract WHERE source_var IS NOT NULL),
present AS (SELECT DISTINCT country, source_var, COALESCE(campaign, 'NA') AS c FROM extract WHERE source_var IS NOT NULL),
missing AS (
    SELECT v.country, v.source_var, u.c FROM vars v JOIN universe u ON v.country = u.country
    EXCEPT
    SELECT country, source_var, c FROM present
)
SELECT country, source_var, string_agg(c, ', ' ORDER BY c) AS missing_campaigns
FROM missing GROUP BY country, source_var"""

FIRST_ACTIVITY_CAMPAIGNS_SQL = """
SELECT cam_id, cam_nombre, cam_primera_encuesta_sm2_desk_title FROM campaigns
WHERE cam_primera_encuesta_sm2_desk_title LIKE 'FIRST_ACTIVITY%'"""
