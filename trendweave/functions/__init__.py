"""Column expressions shared by the operators. None of them depends on the session's time zone."""
