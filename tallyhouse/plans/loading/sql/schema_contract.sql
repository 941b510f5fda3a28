-- uses: checked_records
SELECT file_id, record_no, source_table, reason, field FROM checked_records WHERE reason IS NOT NULL
