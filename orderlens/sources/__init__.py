"""Sources and sinks: order files, loose records, truth labels, reports."""
