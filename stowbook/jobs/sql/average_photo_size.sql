SELECT disk_id, avg_size FROM disk_totals
