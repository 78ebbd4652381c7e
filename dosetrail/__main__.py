from dosetrail.cli import main

main()
