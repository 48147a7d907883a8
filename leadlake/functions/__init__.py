"""Scalar column functions, all built from Spark's JVM-side expressions."""

from leadlake.functions.columns import (
    date_parts, decode_object_key, encode_record, ingest_time, is_blank, is_json_object, lookback_bound,
    normalize_email, ntz_literal, object_base_name, proper_name, restrict_domain,
    run_id_of, silver_key_of, to_id, to_local, to_ntz,
)
