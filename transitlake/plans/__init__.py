"""Jobs and reports composed from the operators: feed loads, stored views and analytical reports."""
