"""Generate firewall configuration files from scored records. This package never modifies a host."""
