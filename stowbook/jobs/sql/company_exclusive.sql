SELECT disk_id, is_exclusive FROM disk_totals
