"""Declared input schemas. Fields are positional and every field is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(),
          "double": DoubleType(), "binary": BinaryType()}


def _schema(spec: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in spec])


# The 29 fields of one on-time record, in file order.
FLIGHT_FIELDS = [
    ("year", "int"), ("month", "int"), ("day", "int"), ("dow", "int"),
    ("deptime", "int"), ("sdeptime", "int"), ("arrtime", "int"), ("sarrtime", "int"),
    ("carrier", "string"), ("fn", "int"), ("tn", "string"),
    ("aetime", "int"), ("setime", "int"), ("airtime", "int"),
    ("arrdelay", "int"), ("depdelay", "int"),
    ("ocode", "string"), ("dcode", "string"), ("dist", "int"),
    ("tintime", "int"), ("touttime", "int"),
    ("cancelled", "string"), ("ccode", "string"), ("diverted", "int"),
    ("cdelay", "int"), ("wdelay", "int"), ("ndelay", "int"), ("secdelay", "int"),
    ("latedelay", "int"),
]

# The per-endpoint block of a flow record; it appears once with suffix _c (client)
# and once with suffix _s (server).
FLOW_ENDPOINT_FIELDS = [
    ("ip", "string"), ("port", "int"), ("packets", "int"), ("rst", "int"), ("ack", "int"),
    ("purack", "int"), ("unique_bytes", "bigint"), ("data_pkts", "int"),
    ("data_bytes", "bigint"), ("rexmit_pkts", "int"), ("rexmit_bytes", "bigint"),
    ("out_seq_pkts", "int"), ("syn", "int"), ("fin", "int"), ("ws", "int"), ("ts", "int"),
    ("window_scale", "int"), ("sack_req", "int"), ("sack_sent", "int"), ("mss", "int"),
    ("max_seg_size", "int"), ("min_seg_size", "int"), ("win_max", "int"),
    ("win_min", "int"), ("win_zero", "int"), ("cwin_max", "bigint"),
    ("cwin_min", "bigint"), ("initial_cwin", "bigint"), ("average_rtt", "double"),
    ("rtt_min", "double"), ("rtt_max", "double"), ("stdev_rtt", "double"),
    ("rtt_count", "int"), ("ttl_min", "int"), ("ttl_max", "int"), ("rtx_RTO", "int"),
    ("rtx_FR", "int"), ("reordering", "int"), ("net_dup", "int"),
    ("unknown_segments", "int"), ("flow_control", "int"), ("unnece_rtx_rto", "int"),
    ("unnece_rtx_fr", "int"), ("different_syn_seqno", "int"),
]

# The 25 whole-connection fields that close a flow record.
FLOW_CONNECTION_FIELDS = [
    ("completion_time", "double"), ("first_time", "double"), ("last_time", "double"),
    ("C_first_payload", "double"), ("S_first_payload", "double"),
    ("C_last_payload", "double"), ("S_last_payload", "double"),
    ("C_first_ack", "double"), ("S_first_ack", "double"), ("first_time_abs", "double"),
    ("c_internal", "int"), ("s_internal", "int"), ("connection_type", "int"),
    ("p2p_type", "int"), ("p2p_subtype", "int"), ("ed2k_data", "int"),
    ("ed2k_signaling", "int"), ("ed2k_c2s", "int"), ("ed2k_c2c", "int"),
    ("ed2k_chat", "int"), ("http_type", "int"), ("ssl_client_hello", "string"),
    ("ssl_server_hello", "string"), ("dropbox_id", "binary"), ("fqdn", "string"),
]

FLOW_FIELDS = (
    [(f"{name}_c", kind) for name, kind in FLOW_ENDPOINT_FIELDS]
    + [(f"{name}_s", kind) for name, kind in FLOW_ENDPOINT_FIELDS]
    + FLOW_CONNECTION_FIELDS
)

# One follow relation: user fr follows user id.
EDGE_FIELDS = [("id", "bigint"), ("fr", "bigint")]

FLIGHT_SCHEMA = _schema(FLIGHT_FIELDS)
FLOW_SCHEMA = _schema(FLOW_FIELDS)
EDGE_SCHEMA = _schema(EDGE_FIELDS)
