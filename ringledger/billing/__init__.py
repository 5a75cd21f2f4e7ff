"""Lead billing: eligibility, client assignment and reconciliation against booked charges."""
