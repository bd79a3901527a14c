"""Jobs that write to the lake. Each can be rerun after a failure without duplicating its output."""
