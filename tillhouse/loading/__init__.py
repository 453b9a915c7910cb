"""Load the raw export into staging: validation rules, quarantine, metrics and the batch log."""
