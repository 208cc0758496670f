"""DataFrame operators: staging, rule matching, reconciliation and table helpers."""
