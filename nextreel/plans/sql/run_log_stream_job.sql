SELECT run, line FROM $run_log_job
