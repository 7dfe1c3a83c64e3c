SELECT disk_id, total_ram FROM disk_totals
