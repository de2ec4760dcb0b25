-- Distinct physical cell ids of the 3uk network.
SELECT DISTINCT pci_top1_3uk AS distinct_pci_top1_3uk
FROM drive_tests WHERE pci_top1_3uk IS NOT NULL
