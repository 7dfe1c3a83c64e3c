SELECT record_no, column_name, raw_value, if(is_well_formed, 'range', 'syntax') AS reason
FROM uploaded_numbers
WHERE raw_value IS NOT NULL AND number IS NULL
