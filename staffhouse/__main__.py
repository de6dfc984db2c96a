from staffhouse.cli import main

main()
