"""Column expressions for dates, labels, numbers and text. None of them shuffles or runs a job."""
