"""Models fitted to cleaned sales in Spark. Only coefficients are collected to the driver."""
