"""DataFrame operators: volume analytics, bars, indicators, screens, table maintenance,
signals, holdings and reports."""
