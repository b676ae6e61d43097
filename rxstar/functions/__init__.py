"""Column expressions shared by the operators: predicates, labels, reason codes and calendars."""
