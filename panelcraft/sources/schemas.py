"""Declared schemas of the panel's source tables.

Reading with a declared schema skips inference, pins types across files and
lets a missing column surface as NULL instead of a schema mismatch.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


MEMBERS = _schema(
    ("p_id", _L),
    ("p_codigo", _S),
    ("p_pais", _S),
    ("p_sexo", _I),
    ("p_fecha_nacimiento", _D),
    ("p_fecha_registro", _TS),
    ("p_estado", _I),
    ("p_ub_id", _L),
    ("p_cam_id", _L),
    ("panelist_key", _L),
    ("panelist_state", _S),
    ("meter_status", _S),
)

MEMBER_EVENTS = _schema(
    ("evt_id", _L),
    ("evt_p_id", _L),
    ("evt_enc_id", _L),
    ("enc_nombre", _S),
    ("evt_tipo", _I),
    ("evt_subtipo_participacion", _S),
    ("evt_fecha_creacion", _TS),
)

MEMBER_ATTRIBUTES = _schema(
    ("pv_p_id", _L),
    ("pv_vd_id", _L),
    ("pv_valor", _S),
)

DEVICES = _schema(
    ("pdev_id", _L),
    ("pdev_p_id", _L),
    ("pdev_creation_timestamp", _TS),
    ("pdev_last_login_timestamp", _TS),
    ("pdev_session_status", _S),
    ("pdev_platform", _S),
    ("pdev_os", _S),
    ("pdev_version_code", _I),
    ("pdev_version_name", _S),
)

DAILY_ACTIVITY = _schema(
    ("panelist_code", _S),
    ("date", _D),
)

GEO_STATES = _schema(
    ("id", _L),
    ("panelist_code", _S),
    ("state", _S),
    ("date", _TS),
)

DEVICE_ACTIVITY = _schema(
    ("panelist_key", _L),
    ("device_key", _L),
    ("activity_date_key", _I),
    ("activity_time_key", _I),
    ("activity_type", _S),
    ("device_type", _S),
    ("device_installation_status", _S),
    ("device_activity_status", _S),
    ("device_first_activity_at_date_key", _I),
)

MAIL_EVENTS = _schema(
    ("mail_message_id", _S),
    ("mail_tags_panelist", _S),
    ("mail_tags_project", _S),
    ("event_type", _S),
    ("mail_timestamp", _TS),
    ("open_timestamp", _TS),
    ("click_link", _S),
    ("click_link_tags", _S),
)

MEMBER_PANELS = _schema(
    ("ppa_p_id", _L),
    ("ppa_pa_id", _L),
    ("pa_nombre", _S),
)

LOCATIONS = _schema(
    ("ub_id", _L),
    ("ub_pais", _S),
    ("ub_nombre", _S),
    ("ub_nivel_1", _L),
    ("ub_nivel_1_nombre", _S),
)

CAMPAIGNS = _schema(
    ("cam_id", _L),
    ("cam_nombre", _S),
    ("cam_primera_encuesta_co_id", _L),
    ("cam_primera_encuesta_sm2_desk_title", _S),
)

CONNECTOR_MAPPINGS = _schema(
    ("comp_co_id", _L),
    ("comp_source_var_name", _S),
    ("comp_destination_vd_id", _L),
    ("vd_nombre", _S),
)

MAPPING_SNAPSHOTS = _schema(
    ("comp_co_id", _L),
    ("snapshot_date", _D),
    ("comp_source_var_name", _S),
    ("comp_destination_vd_id", _L),
    ("vd_nombre", _S),
)

DEVICE_LOGINS = _schema(
    ("login_id", _L),
    ("login_p_id", _L),
    ("hardware_id", _S),
    ("login_timestamp", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "members": MEMBERS,
    "member_events": MEMBER_EVENTS,
    "member_attributes": MEMBER_ATTRIBUTES,
    "devices": DEVICES,
    "daily_activity": DAILY_ACTIVITY,
    "geo_states": GEO_STATES,
    "device_activity": DEVICE_ACTIVITY,
    "mail_events": MAIL_EVENTS,
    "member_panels": MEMBER_PANELS,
    "locations": LOCATIONS,
    "campaigns": CAMPAIGNS,
    "connector_mappings": CONNECTOR_MAPPINGS,
    "mapping_snapshots": MAPPING_SNAPSHOTS,
    "device_logins": DEVICE_LOGINS,
}
