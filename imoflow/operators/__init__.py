"""DataFrame operators: landing, field rules, normalization, history, audits and reports."""
