FROM $current_correlation
