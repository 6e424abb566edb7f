SELECT run_id, seq, value FROM route_lines
