"""Every job by name, for the command-line runner."""

from __future__ import annotations

from ridelake.plans import dispatch, order_watch, orders, rides, trip_upkeep, trips

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (rides, ["ride_etl_job", "ride_ingest", "ride_projection", "ride_table_count",
                 "ride_partition_counts", "ride_order_labels", "ride_quality_report", "report_product",
                 "report_timeliness", "report_traffic", "report_weekday", "report_price",
                 "report_distance", "ride_report_suite", "sql_report_product", "sql_report_timeliness",
                 "sql_report_traffic", "sql_report_price", "ride_city_report", "ride_daily_summary",
                 "ride_hourly_demand", "ride_weekday_product", "ride_supply_balance",
                 "ride_fee_quantiles_approx"]),
        (trips, ["trip_precombine", "trip_insert", "trip_upsert", "trip_overwrite", "trip_delete",
                 "trip_change_apply", "trip_commit_changes", "trip_snapshot", "trip_copy_on_write_snapshot",
                 "trip_merge_on_read_snapshot", "trip_event_time_snapshot", "trip_time_travel",
                 "trip_recent_rows", "trip_commits", "trip_incremental", "trip_incremental_fares",
                 "trip_fare_range", "trip_top_fares", "trip_pick_keys", "trip_driver_totals",
                 "trip_partition_summary", "trip_key_history", "trip_live_counts_as_of",
                 "trip_snapshot_diff", "trip_compacted_snapshot", "trip_incremental_event_time",
                 "trip_version_history", "trip_delete_picked"]),
        (trip_upkeep, ["trip_erase_driver", "trip_incremental_sync", "trip_seen_at_event",
                       "trip_copy_repair", "trip_driver_report_refresh", "trip_commit_undo"]),
        (dispatch, ["ride_nearest_car", "ride_demand_forecast"]),
        (orders, ["message_decode", "message_key_filter", "order_payload_parse", "order_message_etl",
                  "order_message_quarantine", "message_publish", "order_batch_backfill",
                  "order_table_partitions", "order_stream_daily_status", "order_stream_user_totals",
                  "order_stream_retry_report", "order_late_arrivals", "order_distinct_users_approx",
                  "order_stream_ingest", "order_stream_restart", "order_stream_rate_limited",
                  "order_stream_replay", "order_stream_status_counts", "order_stream_incremental",
                  "order_lifecycle", "order_rolling_week"]),
        (order_watch, ["order_quarantine_recover", "order_overdue_watch", "order_user_sessions"]),
    ]
    for name in names
}
