WITH chart AS ${current_events}
SELECT * FROM ${result_chains}
