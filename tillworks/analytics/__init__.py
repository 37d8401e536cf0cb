"""Reports over cleaned transaction lines and order lines."""
