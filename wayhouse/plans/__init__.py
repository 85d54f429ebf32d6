"""Jobs that write to the warehouse: extract, load, build, test and fact table maintenance."""
