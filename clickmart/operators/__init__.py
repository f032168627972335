"""DataFrame-to-DataFrame operators of last-paid-click attribution and its reports."""
