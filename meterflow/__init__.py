"""meterflow: fleet analytics for water, gas and electricity meters on Spark.

Raw exports, device logs, radio packets, pulse streams and dial photos go in;
clean readings, profiles, forecasts and delivery reports come out.  Every
operator is a function from DataFrames to a DataFrame, keyed by ``meter_id``.
"""

from meterflow.session import get_session, scratch_dir, read_table

__all__ = ["get_session", "scratch_dir", "read_table"]
