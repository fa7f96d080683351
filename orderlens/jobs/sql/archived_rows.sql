SELECT file_path, source, cell FROM {{archived_records}} WHERE record_number > 0 AND NOT malformed
