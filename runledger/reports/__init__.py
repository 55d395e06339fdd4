"""Reports for export operators and auditors, implemented as DataFrame transformations."""
