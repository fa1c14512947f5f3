"""DataFrame operators: standardising, reconciling, profiling, history, audits."""
