SELECT run_id, line_no, charset, line FROM mask_secret_lines JOIN log_file_verdicts USING (run_id)
