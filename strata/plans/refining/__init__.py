"""Gold refining: the process log, what each stage enriches, and whether test rows resemble training rows."""
