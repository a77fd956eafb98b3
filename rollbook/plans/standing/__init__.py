"""Academic standing: warnings for failed results and suspensions for repeated warnings."""
