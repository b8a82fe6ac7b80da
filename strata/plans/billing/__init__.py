"""Usage billing for the telecom subscribers: monthly usage, revenue, tests and audits."""
