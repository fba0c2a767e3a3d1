SELECT input_name, row_count FROM ${input_audit}
