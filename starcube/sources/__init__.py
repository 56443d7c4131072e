"""Sources and sinks: the raw scan export, staged CSV folders, the warehouse and the text report."""
