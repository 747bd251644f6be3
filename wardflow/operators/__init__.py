"""DataFrame operators: decoding, windowing, scoring, alerts, queries and checks."""
