"""Sources and sinks of the invoice-triage tables."""
