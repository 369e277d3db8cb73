"""Load plans, each built from a JSON job argument and fully validated before execution."""
